"""Web pages line by line, marked by hand: + for content, - for boilerplate. All of them are made up."""

PAGES = """\
- Home | News | Sport | Weather | Contact
- Skip to main content
+ The harbour was quiet when the first boats came back in the early morning.
+ Nobody had expected them before noon, and the market hall was still closed.
+ By eight, however, forty crates of herring stood on the quay.
- Share this article
- Tweet | Pin | Mail
- (c) 2019 Harbour Post. All rights reserved.

- Startseite > Ratgeber > Garten
+ Tomaten brauchen viel Sonne und einen Platz, der vor Regen geschützt ist.
+ Gießen Sie morgens, und zwar nur an der Wurzel.
- Anmelden | Registrieren | Warenkorb (0)
- Impressum | Datenschutz | AGB

+ How to mend a flat tyre
+ Take the wheel off and let out the rest of the air.
+ Push the tyre to the middle of the rim, then lift one side over it with two levers.
+ Done!
- Related: *** Best pumps 2020 *** | 10 tyres for winter | SALE -50%
- Accept cookies | Settings | More...

- MENU | SEARCH | LOGIN
- >>> FREE SHIPPING OVER $50 <<<
- Shop | Men | Women | Kids | Sale
- $19.99 | $24.99 | $9.99
- FOLLOW US | FACEBOOK | RSS

+ Le musée rouvre ses portes après trois ans de travaux.
+ Les visiteurs y trouveront deux nouvelles salles et un petit café.
- Accueil | Culture | Sorties | Abonnez-vous
+ L'entrée reste gratuite le premier dimanche du mois.
- Mentions légales | Plan du site | Contact

- Inicio | Noticias | Deportes | Tienda
+ El río creció durante la noche y cubrió el puente viejo.
+ Los vecinos pasaron la mañana limpiando sus casas.
- Compartir | Imprimir | Enviar
- Aviso legal | Cookies | Mapa web
"""
