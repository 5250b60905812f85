"""End-to-end batch jobs. Each composes the library's steps and ends in a single commit to a store."""
