"""End-to-end warehouse orchestration, run daily or driven by a control table."""
