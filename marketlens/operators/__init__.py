"""DataFrame -> DataFrame analyses."""
