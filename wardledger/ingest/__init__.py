"""Source-to-bronze ingestion: control-driven extracts, landing files, archiving, audit rows and logs."""
