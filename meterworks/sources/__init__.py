"""Readers and writers for files, directories, catalogs and databases."""
