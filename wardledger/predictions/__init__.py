"""Models for denials, payments, cash collections, patient segments, visit volume and billing anomalies."""
