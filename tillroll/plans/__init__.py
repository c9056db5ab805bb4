"""End-to-end jobs: nightly build, quality-gated publishing, upload refresh."""
