"""What the jobs need from the cluster: a session, shared storage and scratch space."""
