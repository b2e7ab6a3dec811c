"""Table-level jobs: feeds to published tables, marts, profiles, reports and checks."""
