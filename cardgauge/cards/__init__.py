"""Reference data for cards, accounts, tokens, cardholders, statements, applications and dealers."""
