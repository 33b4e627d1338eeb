"""The jobs: staging, integration, version history, marts, reports, feed checks."""
