"""Read-only reports on the sales and the derived panel, computed without expanding the grid."""
