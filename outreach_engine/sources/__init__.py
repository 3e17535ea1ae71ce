"""Reading tables and sheet exports, writing table states and logs."""
