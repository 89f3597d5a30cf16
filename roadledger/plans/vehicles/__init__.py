"""Jobs that track vehicles across crashes by VIN."""
