"""Jobs that reconcile stored transfer orders with the latest snapshot."""
