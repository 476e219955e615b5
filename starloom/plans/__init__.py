"""Warehouse jobs built from the operators: calendar, dimensions, facts,
reports, audits, pipelines and upkeep."""
