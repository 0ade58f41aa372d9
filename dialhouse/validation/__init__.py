"""Post-load warehouse validation: schema checks, data quality checks and source reconciliation."""
