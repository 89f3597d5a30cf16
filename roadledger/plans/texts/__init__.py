"""Jobs that analyse the free-text charge and damaged property fields."""
