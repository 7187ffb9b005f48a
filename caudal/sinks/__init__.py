"""Writers for report datasets and CSV exports."""
