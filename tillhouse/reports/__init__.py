"""Reports over sales lines and source changes."""
