"""Birthday greetings and contact lists."""
