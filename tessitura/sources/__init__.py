"""Reading the catalogue tables and raw deliveries; writing text result files."""
