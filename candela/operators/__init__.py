"""``DataFrame -> DataFrame`` building blocks over one long table of series."""
