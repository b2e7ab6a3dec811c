"""DataFrame operators shared by the jobs: lookups, de-duplication, ordering, merging."""
