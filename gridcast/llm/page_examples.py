"""Labelled example pages from which the main-text classifier learns.

The pages are written for this purpose. Elements whose text belongs to the
article carry the attribute ``data-main``; the classifier never sees it.
"""

PAGES = [
    """<body><nav><a href=/>Home</a> <a href=/w>World news and reports</a></nav>
    <div class="ad">Save on your next holiday with our partner, offer ends on Sunday at noon.</div>
    <article><h1 data-main>Harbour reopens</h1><p data-main>The harbour opened again on Monday after repairs that took the whole winter
    and cost less than planned.</p><p data-main>Ships came at once.</p><p data-main>So did <a href=/g>gulls</a>.</p></article>
    <footer>Copyright by the publisher. Written for readers in the whole country, every day of the year.</footer></body>""",
    """<header><h1>The Daily Example</h1><p>Independent reporting since the last century, in print and online.</p></header>
    <main><h1 data-main>Rain</h1><p data-main>It rained.</p><ul><li data-main>North: heavy showers</li><li data-main>South: some drizzle in the evening</li></ul>
    <blockquote data-main>We have not seen such clouds in years, said a farmer near the river.</blockquote></main>
    <aside><h2>Most read</h2><p>How a village saved its library from closing, told by those who were there.</p></aside>
    <section id="comments"><p>I live there and it was much worse than you write, the cellar was full of water.</p><p>Same here.</p></section>""",
    """<div id="cookie-notice">We use cookies to make this site work and to learn how it is used. <a href=/c>Settings</a></div>
    <div class="menu"><ul><li><a href=/a>Sport</a></li><li><a href=/b>Culture</a></li></ul></div>
    <div class="content"><h2 data-main>Three goals in ten minutes</h2><div data-main>The guests scored early, then again, and then once more before the break,
    and the stadium fell silent.</div><p data-main>Final score: 3 to 0.</p></div>
    <form><p>Sign up for our letter and get the best stories of the week every Friday morning.</p><button>Send</button></form>
    <div class="footer"><p>Imprint</p><p>All prices include tax and all times are local times unless a text says otherwise.</p></div>""",
    """<div><a href=/1>One</a> | <a href=/2>Two</a> | <a href=/3>Three</a></div>
    <div><p data-main>A page without any structure can still hold a long text, and this one does: it goes on for quite a few words, as an article would.</p>
    <p data-main>The second paragraph is just as long as the first one, because whoever wrote it had more to say about the matter at hand.</p></div>
    <div><a href=/4>Next page</a></div><div><a href=/5>Back to the list of all pages in this part</a></div>""",
    """<article><header><h1 data-main>Old bridge</h1></header><p data-main>The old bridge stays. Engineers found that its pillars are sound and will last.</p>
    <table><tr><td data-main>Built</td><td data-main>1898</td></tr></table><div class="related-links"><p>Read also how the new bridge was planned and why it was never built.</p></div>
    <p data-main>Work starts in May.</p></article><div class="sidebar"><p>Weather</p><p>Sunny with a light wind from the west, and cooler at night than last week.</p></div>""",
    """<article><h1 data-main>Short</h1><p data-main>Yes.</p><p data-main><a href=/q>A paragraph that is one link</a></p></article>
    <div class="comment-list"><article class="comment"><p>Finally somebody says so, thank you for this text and please write more.</p></article></div>
    <div class="popup notice"><p>Your trial ends soon. Choose a plan now and keep reading without a break.</p></div>""",
    """<body class="has-sidebar two-columns"><div><a href=/>Start</a> <a href=/n>News</a> <a href=/s>Sport</a></div>
    <div>This site is free to read because our partners pay for the space around it.</div>
    <div><h1 data-main>The last ferry of the evening</h1>
    <p data-main>For forty years the ferry has left the northern pier at nine, carrying workers, students and now and then a goat to the island across the sound.</p>
    <p data-main>From spring on there will be a bridge, and the company that runs the boats has told its crews that the evening trip is the first that will go.</p>
    <p data-main>Nobody cheered.</p>
    <p data-main>The captain, who has made the trip more than nine thousand times, says that a bridge cannot wait for somebody who is late, and that a ferry can.</p></div>
    <div>Published by the island press, printed on the mainland.</div><div><a href=/i>Imprint</a> <a href=/p>Privacy</a></div></body>""",
    """<form action="/page" method="post"><table><tr><td><a href=/1>Archive</a></td><td><a href=/2>Contact</a></td></tr></table>
    <div>Order before Friday and get two jars of honey for the price of one.</div>
    <div><h2 data-main>How bees find their way</h2>
    <div data-main>A bee that has found a field of clover flies home and dances, and the angle of her dance tells the others where to fly, measured from the sun.</div>
    <div data-main>When clouds hide the sun she uses the pattern of light in the sky, which bees can see and people cannot, and her sisters understand her all the same.</div>
    <div data-main>Researchers moved a hive by night to test this, and on the next morning most of the bees needed less than an hour to learn the new way home.</div></div>
    <div>Prices include tax. Delivery takes three to five days.</div><div>Made with care in a small town.</div></form>""",
    """<div>Our office is closed on public holidays, please call again on the next working day.</div>
    <article><h1 data-main>New timetable</h1><p data-main>Trains on the valley line run every half hour from December.</p><p data-main>The last one leaves at midnight.</p></article>
    <div>Book a room near the station today and save up to a third of the usual price of your stay.</div>
    <div>The publisher is not responsible for the content of other sites that this page refers to.</div>""",
    """<div class="page menu-closed"><div><a href=/>Home</a></div><div><a href=/r>Recipes</a></div><div>Now with free delivery for all new customers until the end of this month.</div>
    <div><h1 data-main>Bread without kneading</h1>
    <p data-main>Mix flour, water, salt and very little yeast in the evening, cover the bowl with a cloth and leave it alone in the kitchen until the next day.</p>
    <p data-main>By noon the dough has doubled and is full of bubbles, so all that you have to do is to fold it twice and let it rest for another hour or so.</p>
    <p data-main>Heat the oven with a heavy pot inside, drop in the dough, put on the lid and bake it for half an hour, then ten minutes more without the lid.</p></div>
    <div>More from our kitchen</div><div><a href=/k1>Soup for cold days</a></div><div><a href=/k2>Five ways to cook an egg</a></div>
    <div>Tested by people who like to eat.</div></div>""",
    """<body><div>You are reading the free edition. Members see every page without adverts.</div>
    <main class="content-with-sidebar"><h1 data-main>Library opens on Sundays</h1><p data-main>Readers asked for it, and the town agreed.</p>
    <p data-main>From May the doors open at ten.</p><p data-main>Two new librarians share the work, and a small cafe on the ground floor will sell tea, coffee and cake until the evening.</p></main>
    <div>All photographs belong to those who took them and may not be used without a written permit.</div></body>""",
    """<div><a href=/a>Tables</a> <a href=/b>Chairs</a></div><div>Welcome to our shop.</div><div><a href=/c>Oak table</a> now 20% off</div><div>Add to basket</div>
    <div><a href=/d>Pine chair</a> sold out</div><div>Add to basket</div><div>Open from nine to five.</div><div>Call us or write to us, we answer within one day.</div>""",
    """<div class="top-banner">Free trial for thirty days, after that the monthly price applies unless you cancel in time, and your data stays with us for as long as the law demands.</div>
    <div><h1 data-main>Snow in the hills</h1>
    <p data-main>Above eight hundred metres it has snowed since Tuesday, and the road over the pass is open only for cars with chains and for the bus.</p>
    <p data-main>Schools stay open.</p>
    <p data-main>The weather office expects a thaw at the weekend and asks people who live near the streams to clear their cellars before the water comes.</p></div>
    <div id="comments"><p>We live right below the pass and have not seen a plough since Wednesday, although the town promised last year that this would never happen again.</p>
    <p>Chains are not enough, I drove up there yesterday with new ones and still slid back twice before somebody with a tractor pulled me out of the ditch.</p></div>
    <aside><p>Our reporters have covered the hills for thirty years and know every farm, every path and every inn, and they answer your questions each Thursday from noon.</p></aside>""",
    """<div>To show you this page we and our partners store data on your device, among them numbers that tell one device from another, and you can object to that at any time.</div>
    <article><h1 data-main>Choir wins prize</h1><p data-main>The choir of the old mill sang three songs and won.</p><p data-main>It was founded only two years ago, and most of its members had never sung in public before they joined, said its conductor after the concert.</p>
    <ul><li data-main>First: Mill Choir</li><li data-main>Second: Harbour Voices</li></ul></article>
    <div>No part of this page may be copied, stored or passed on in any form without the written consent of the publisher, who has checked all facts with care but is not liable for mistakes.</div>""",
    """<div class="nav-open"><header><a href=/>Village post</a></header>
    <div><h1 data-main>Why the well ran dry</h1>
    <p data-main>The well on the green has given water since the village was founded, and nobody alive could remember a summer in which the bucket came up empty.</p>
    <p data-main>This year it did. A hydrologist who measured the level for six weeks found that the new quarry pumps away more water than the rain brings back.</p>
    <p data-main>The quarry disagrees.</p>
    <p data-main>Its owners have ordered a study of their own, which is due in autumn, and until then they will send a tank of drinking water every second day.</p></div>
    <article><a href=/x>Fire brigade seeks volunteers</a><p>Training starts in June.</p></article><article><a href=/y>Market moves</a><p>From the square to the school.</p></article></div>""",
    """<form><div class="layout-sidebar-left"><div><a href=/>Home</a> <a href=/map>Map</a></div><article><h2 data-main>Museum finds lost map</h2>
    <p data-main>It lay behind a cupboard.</p><p data-main>The map shows the town before the great fire, with every house and the name of its owner.</p></article>
    <div class="sidebar"><p>Visit us on weekdays from ten to five, groups please call before they come.</p></div></div></form>""",
    """<p data-main>A single paragraph is all that some pages hold, saved by hand and without any frame around it, and it is the text that a reader wants.</p>""",
    """<h1 data-main>On walking</h1><p data-main>Whoever walks to work sees the same street twice a day, and after a year knows which cat belongs to which door and who is late with the bins.</p>
    <p data-main>It takes longer.</p><p data-main>But the time is not lost, as people in cars believe, because a head that is carried along at walking pace thinks about things that it would else forget.</p>""",
    """<div><a href=/>Home</a> <a href=/t>Travel</a></div><h1 data-main>Night train</h1>
    <p data-main>The night train to the coast is back after eleven years, with old sleeping cars that were painted blue and given new beds, and it is full until August.</p>
    <p data-main>Bring your own breakfast, because the dining car is still in the workshop, and book the upper bed if you would like to see the sun rise over the marshes.</p>""",
    """<article><p data-main>Cut sh</p></article>""",
    """<div>We have changed our terms, and by reading on you agree that we may pass on what you write to us to the companies that run this site for us.</div>
    <div>Readers who sign up this week get the printed paper for three months at half the price, with the puzzle book and a bag that holds all of it.</div>
    <article><h1 data-main>Pool stays shut</h1><p data-main>The town pool stays shut until the pump is mended.</p><p data-main>That takes a month.</p>
    <p data-main>The pump is older than most of those who swim there, and the only workshop that still makes parts for it has a long list of other pools to look after before it can send somebody.</p>
    <p data-main>Until then a bus takes swimmers to the lake, where the town has put up changing rooms, a kiosk and a raft, and where two lifeguards are on duty every day from ten in the morning until dusk.</p></article>
    <div>This site is run by a society that is entered in the register of the district court, and its board is elected by the members once every two years.</div>
    <div>Complaints about what we write go to the press council, which hears both sides, decides within three months and prints what it has found in its yearly report.</div>""",
    """<nav><a href=/>Front page</a></nav><article><h1 data-main>Kites over the dike</h1><p data-main>More than sixty kites flew over the dike on Sunday, among them a whale as long as a bus.</p>
    <p data-main>Wind is needed for next year too, and the club has already asked for it, its chairman said.</p></article>
    <footer>All texts by the kite club and its friends.</footer><div>Written, printed and folded by hand.</div>""",
    """<div>Try our new app.</div><article><h1 data-main>Owl in the tower</h1><p data-main>A barn owl has moved into the church tower, and the bells will be silent until her young can fly.</p></article>
    <div>Letters to the editor are welcome at any time.</div><footer>Photographs by our readers unless we say otherwise.</footer>""",
]
