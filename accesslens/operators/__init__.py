"""DataFrame → DataFrame operators. They trigger no action unless documented."""
