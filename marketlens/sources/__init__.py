"""Reading the study's tables and raw drops, and writing result tables."""
