"""End-to-end jobs: loads, refreshes and replays that write the warehouse."""
