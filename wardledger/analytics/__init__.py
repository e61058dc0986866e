"""Revenue-cycle reports on revenue, payors, providers and patients.

Inputs are raw extract rows mapped to the common data model. Unless documented otherwise, reports use the
latest version of each record. Unlike in the gold tables, IDs are scoped by hospital.
"""
