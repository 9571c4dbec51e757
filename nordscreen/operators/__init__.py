"""DataFrame-to-DataFrame steps of the screen: universe, ratios, statements,
prices, panel, screen, duplicates and stores."""
