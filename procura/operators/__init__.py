"""DataFrame-to-DataFrame operators over register rows."""
