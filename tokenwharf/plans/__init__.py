"""Jobs that build and maintain the target table: setup, runs, loads, catch-up and repairs."""
