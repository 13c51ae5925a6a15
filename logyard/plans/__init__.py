"""End-to-end jobs: extraction runs that read ranges and advance cursors, request validation
and replay, publishing, and archiving the landed log."""
