"""DataFrame-to-DataFrame operators over clicks, requests and stored results."""
