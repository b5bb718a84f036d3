"""Order versions and the sales facts built from them."""
