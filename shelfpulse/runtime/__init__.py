"""What every job needs from the cluster: a session, file metadata and shared scratch space."""
