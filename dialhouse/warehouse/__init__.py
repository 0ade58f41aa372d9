"""Target and staging tables, table maintenance, and export to an external SQL warehouse."""
