"""Game economy analytics: coin inflation, item balance, retention and monetization."""
