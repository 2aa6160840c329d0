"""Scans of raw inputs: mail exports, drive listings, landed files, transcripts,
manifests, and a JDBC bridge."""
