"""DataFrame building blocks shared by the jobs, audits and measures."""
