"""Jobs that update, archive or delete existing rows. Commits are atomic, so readers never see partial changes."""
