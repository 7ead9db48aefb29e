"""Silver layer: cleaning, promotion resolution and sales line pricing."""
