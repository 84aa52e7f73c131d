"""End-to-end jobs: reports, change-table refreshes and the live board, over a folder of tables."""
