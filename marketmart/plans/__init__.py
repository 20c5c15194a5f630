"""Load plans: end-to-end jobs for full and incremental warehouse loads."""
