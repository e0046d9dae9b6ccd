"""Data sources: feeds, CSV files, file listings and generated samples."""
