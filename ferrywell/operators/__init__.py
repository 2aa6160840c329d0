"""DataFrame-to-DataFrame operators: mail, files, journal, inference and reports."""
