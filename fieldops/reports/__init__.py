"""Dashboard tables and data-quality reports."""
