"""Landing folder jobs: staging a run, expiring old batches and erasing users."""
