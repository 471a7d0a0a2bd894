"""DataFrame -> DataFrame operators shared by tables and streams."""
