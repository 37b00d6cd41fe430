"""Multi-step jobs: storing, loading, upserting, bundling and refreshing."""
