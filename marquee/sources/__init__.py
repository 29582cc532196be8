"""Readers and writers for the site's raw layouts and stores."""
