"""Table storage, and scratch space in the cluster's shared folder."""
