"""Sentences with marked personal data, from which the word-shape field learns.

All names, addresses and numbers are made up. A mark reads {kind|text}. Besides forms
that the fixed rules know, the table holds forms that they miss: national phone numbers,
spelled-out e-mail signs, IP addresses made unclickable, and masked card numbers. The
unmarked sentences hold numbers that only look similar.
"""

SAMPLES = """\
Call me at {phone|555-0142} after six.
My number is {phone|555-0187}, please ring twice.
You can reach the office on {phone|(017) 555-0142} during the week.
Phone: {phone|(043) 555-0119}
Tel. {phone|017-555-0142} or write to {email|jane.doe@mail.example.org} instead.
Her new phone number: {phone|017.555.0163}.
Bitte Rückruf unter {phone|0171 5550142} bis Freitag.
Telefon {phone|030 5550187}, Fax {phone|030 5550188}
Appelez le {phone|01 55 50 14 27} avant midi.
Mon téléphone est le {phone|06 55 50 11 93}, merci.
Llame al {phone|915 550 142} para reservar.
Contact {phone|+1 (017) 555-0142} or {phone|(017) 555-0143} for help.
He left {phone|555-0110} as his number and went home.
Text {phone|043-555-0176} to cancel the visit.
The plumber's phone is {phone|(091) 555-0134}, ask for Sam.
Call {phone|+44 17 5550 0142} when you land.
Mail {email|sam.roe@example.com} for the list.
Write to {email|jane.doe(at)example.org} with questions.
Contact: {email|press [at] example [dot] org}
Send it to {email|sam (at) example (dot) com} by Monday.
Her address is {email|k.miller[at]mail.example.net}, not the old one.
Schreiben Sie an {email|info (at) beispiel (dot) de} oder rufen Sie an.
Reports go to {email|abuse[at]example[dot]net} only.
Mail {email|office [at] example [dot] net} or {email|office@example.net} please.
Ask {email|info(at)example.com} for a copy.
Forward it to {email|m.rossi(at)mail.example.org} tonight.
Questions? {email|a.b(at)example.net}
The editor is {email|lee.park(at)example.org}, as before.
The scan came from {ip|192.0.2.7} last night.
Block {ip|192[.]0[.]2[.]7} and {ip|198[.]51[.]100[.]23} at once.
Traffic to {ip|203.0.113[.]9} was seen again.
Her laptop had {ip|198.51.100.44} as its address.
The beacon calls {ip|192.0.2[.]61} every hour.
Then {ip|198.51.100[.]17} answered.
A host at {ip|203.0.113[.]201} sent spam, as did {ip|192.0.2[.]8}.
Ban {ip|192.0.2[.]14} for a day.
Logins from {ip|203[.]0[.]113[.]80} were refused.
Card {card|4111 1111 1111 1111} was charged.
We charged your card {card|4111-XXXX-XXXX-1111} today.
Paid with {card|XXXX-XXXX-XXXX-0042} on arrival.
Karte {card|XXXX-XXXX-XXXX-7310} wurde belastet.
Your card {card|**** **** **** 1111} expires soon.
The refund goes to {card|**** **** **** 0420} within a week.
Please confirm card {card|5500005555555559} by phone.
On 2024-05-17 the council met again.
The war of 1990-1995 changed the border.
It happened on 17.05.2024 and again on 05/17/2024.
Version 2.4.1 replaces 2.3.17 and all before.
The book, ISBN 978-0-00-000000-2, costs 12.50 today.
Open 10:30-11:45 and 14:00-18:00 except Sunday.
They won 3-2 and then lost 10-12 in the final.
See pages 120-134 and 1045-1061 for the proof.
Order 20240017 was sent with 3 others.
Parcel 7310042216650381 is on its way to the depot.
In total 1180734409256617 grains were counted by nobody.
The number 6042991837725014 has no meaning here.
Sales rose from 12 500 to 13 250 in 2019.
About 150 200 people live there, 40 000 of them in town.
The price fell by 1,250.00 to 17,400.50 in March.
Item 17-4410 and part 99-1022 are out of stock.
He scored 555 points in 142 games.
The room (see plan) is on floor 3 (left).
Prices (net) are listed below [sic] as agreed.
Use a[0] and b[1] to read the first two values.
Note [3] explains the term (dot) in detail.
*** Breaking *** The mayor resigned today.
BUY!! NOW!! ALL!! MUST!! GO!! TODAY!!
Some### words%%% carry&&& odd*** marks$$$ behind### them.***
Home | News | Sport | Weather | 24 | Contact | About
XXL shirts and XXXL coats are sold out.
Dr. Miller met Mr. Jones at the station, then they left.
Und dann kamen 25 Leute mit 3 Hunden um 17 Uhr.
La ville compte 12 écoles et 4 ponts depuis 1987.
El tren sale a las 17:45 del andén 3 cada día.
This is an ordinary sentence about the weather and the sea.
"We will see," she said, "what the next year brings."
"""
