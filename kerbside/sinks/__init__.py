"""Writers for reports and stored tables. All are safe to rerun after a failure."""
