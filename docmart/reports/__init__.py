"""Read-only views and analyses of the mart, the deliveries and the logs."""
