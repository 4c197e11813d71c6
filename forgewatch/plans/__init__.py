"""Multi-step jobs: versioned table writes, derived reporting tables and exports."""
