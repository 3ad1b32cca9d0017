"""Jobs that load the bronze, silver and gold layers, and reports on their output."""
