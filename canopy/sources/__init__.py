"""Sources: templated SQL, catalog tables, delimited files and landing lines."""
