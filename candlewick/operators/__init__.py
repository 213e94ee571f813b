"""DataFrame operators over the long bar table and the model logs."""
