"""End-to-end batch jobs. Each reads from and writes to the directories passed to it."""
