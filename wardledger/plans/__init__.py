"""Jobs that span several layers and run as one Spark application."""
