"""Readers and writers: declared tables, CSV, framed reports, text files, archives and table stores."""
