"""Whole jobs: each function reads the tables under a data folder and returns
the DataFrame of one report or summary."""
