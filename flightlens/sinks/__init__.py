"""Writers: CSV reports, search-index documents and published tables."""
