"""Data quality reports on input problems and on records the models silently drop or mask."""
