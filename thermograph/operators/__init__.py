"""DataFrame-to-DataFrame operators: parsing, summaries, rankings and reports."""
