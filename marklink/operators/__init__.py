"""DataFrame-to-DataFrame steps: profiles, lexicons, tokenising, recognition, curation, loans, graph."""
