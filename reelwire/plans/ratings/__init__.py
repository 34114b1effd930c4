"""Reports on film ratings."""
