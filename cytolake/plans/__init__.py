"""Study questions as named jobs: each takes a session and the folder of delivered tables."""
