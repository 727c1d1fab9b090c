"""Client jobs: identity resolution, activity profiles, segmentation and the expiry watchlist."""
