"""Feed audits that run before or alongside a load: input profiling, data loss checks and dry-run previews."""
